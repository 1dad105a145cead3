"""Operators that turn raw documents into training data for language models.

Unless documented otherwise, an operator returns its input rows with result columns appended.
An input column with the same name as a result column is overwritten; all others pass through
unchanged, including nulls. Filters preserve the input schema.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
