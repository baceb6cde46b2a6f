"""Operators that prepare a text corpus for training a language model."""

from pyspark import cloudpickle

import daybook

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(daybook)
