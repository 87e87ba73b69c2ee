"""Jobs that load and maintain the lakehouse layers: landing, bronze, silver (with quarantine), and gold."""

from meterlake.lakehouse.layout import Lakehouse, Settings

__all__ = ["Lakehouse", "Settings"]
