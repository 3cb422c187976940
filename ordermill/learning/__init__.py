"""Models trained on marketplace history: risk scores, estimates, forecasts, segments and recommendations."""

import sys
from datetime import datetime

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Models train on data before this cutoff and predict from the cutoff onwards.
DEFAULT_CUTOFF = datetime(2024, 9, 1)
