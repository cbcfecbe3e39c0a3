"""tonecast: sentiment analytics for labelled review text on Apache Spark.

The library ingests delimited review corpora, profiles and validates them,
cleans and stems text, builds count, TF-IDF, hashed and word-vector
features, trains and tunes MLlib classifiers, and scores new text in batch
and streaming jobs. Every job is a DataFrame or MLlib plan; the corpus never
passes through the Spark driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs defined in this package travel with the job (pickled by value),
# so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
