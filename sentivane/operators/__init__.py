"""DataFrame operators: filters, features, the classifier, evaluation and opinions."""

from pyspark import cloudpickle

from sentivane.operators import kernels

# Ship the worker-side kernels by value so executors need no installed package.
cloudpickle.register_pickle_by_value(kernels)
