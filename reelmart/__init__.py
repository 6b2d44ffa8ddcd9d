"""reelmart: a film-localization data warehouse on PySpark."""

__version__ = "0.1.0"
