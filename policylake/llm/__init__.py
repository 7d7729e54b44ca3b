"""Text preprocessing for LLM training: cleaning, scanning, scoring, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
