"""talentlens: Spark jobs that score professional profiles, classify job titles, build
regional job-demand tables, train a quality-tier classifier, match profiles to strong
exemplars and generate improvement advice and rewritten bios.

Functions of this package are pickled by value when Spark ships them to Python
workers, so executors need the package neither installed nor on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
