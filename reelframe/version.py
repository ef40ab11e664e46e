"""Version of the analyses' semantics.

Job folders are tagged with it, so restarts never reuse results written by a
version that computed differently.
"""

__version__ = "0.1.0"
