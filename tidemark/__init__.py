"""tidemark: DataFrame jobs for weather feeds, a news feed and an emotion corpus.

Sub-packages:

* ``sources``   - table loaders, JSON folder scans, landing and the table store.
* ``functions`` - Column -> Column helpers (time, text, labels, titles).
* ``operators`` - DataFrame -> DataFrame building blocks (nesting, joins, merges,
  sampling, time series, classification, recommendation).
* ``plans``     - whole jobs over named input tables, one function per result.
* ``streaming`` - restartable file and table streams feeding keyed merges.
"""

__version__ = "0.1.0"

import sys as _sys


def _pickle_by_value() -> None:
    # Functions that run inside Python workers (grouped pandas functions) are
    # shipped with their code, so executors need no installed copy.
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(_sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_pickle_by_value()
