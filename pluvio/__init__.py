"""pluvio: next-period forecasting on keyed, dated tables with Spark.

Prepare a station history, fill gaps from cascading group medians and modes,
encode cyclic features, standardise, split exactly by stratum, rebalance with
SMOTE, train small dense networks across executors, tune a decision threshold,
and score requests in batch, by arrival day or as a stream.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions that run on executors (pandas UDFs, grouped maps) are
# pickled with their code, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
