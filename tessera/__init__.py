"""Tessera: DataFrame jobs for table analysis, text streams, synthetic data and MLlib models.

Every public function either maps DataFrames to DataFrames (``operators``,
``functions``) or runs a whole job from a data folder (``plans``,
``streaming``).  Nothing here collects table-sized data on the driver.
"""

__version__ = "0.1.0"
