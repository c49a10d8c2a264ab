"""Library version, recorded in every catalogue row."""

__version__ = "0.1.0"
