"""Loading, activity analysis, tag rule mining and reputation trees for Q&A forums, on Spark."""

__version__ = "0.1.0"
