"""A bronze, silver and gold sales warehouse for CRM and ERP extracts, built on PySpark."""

__version__ = "0.1.0"
