"""Match flight departures with airport weather and model the resulting delay, on Spark."""

__version__ = "0.1.0"
