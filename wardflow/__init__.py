"""wardflow: episode analytics on Spark.

Turns patient, admission, unit-stay and timestamped measurement tables into one
labelled feature row per stay, prepares features fold by fold without leakage,
fits and tunes Spark ML classifiers, and reports discrimination, calibration and
feature rankings.  Every operator is a DataFrame -> DataFrame function, so the
work is planned by Catalyst and runs wherever the session runs.
"""

from wardflow.config import session_store, recommended_conf

__all__ = ["session_store", "recommended_conf"]
