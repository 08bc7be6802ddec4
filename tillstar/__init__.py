"""Retail warehousing and sales analytics on Spark.

Raw invoice lines are profiled (``quality``), cleaned and modelled as a star schema
(``warehouse``), loaded by batch or streaming jobs (``plans``, ``streaming``) and analysed
(``analysis``, ``models``).
"""

__version__ = "0.1.0"
