"""Operations that prepare text corpora for language-model training.

Their Python functions travel to Spark's workers with the code itself, so the workers need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
