"""civicflow: service-request analytics as composable Spark DataFrame jobs.

The package cleans raw city hotline extracts, reports volumes, shares and
resolution times, finds geographic hotspots, and measures demand within a
radius of a chosen site. Every operator is a plain ``DataFrame -> DataFrame``
or ``Column -> Column`` function, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
