"""panelfit: regression analytics on entity-by-period panels, as Spark jobs.

Profile a panel, engineer features, fit least squares with inference, select
features, validate by hold-out, k-fold and leave-one-group-out, and score
requests at three levels of disclosure.
"""

__version__ = "0.1.0"
