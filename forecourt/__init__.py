"""Lead scoring, segmentation and car recommendations on Spark."""

__version__ = "0.2.0"
