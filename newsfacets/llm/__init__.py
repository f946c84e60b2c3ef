"""Operations that prepare text corpora for language-model training.

De-duplication (exact, by line, by passage, by shingle and by embedding), language and
quality classifiers, main-text extraction, source mixing and sequence packing.  Each
module holds one operator that takes and returns DataFrames, and the report that applies
it to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers are shipped with their task by
# value, so executors need numpy, pandas and pyarrow but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
