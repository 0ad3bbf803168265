"""Column expressions: count transforms, row-hash sampling and ranking metrics."""
from sparkrec.functions.ranking import average_precision

__all__ = [ "average_precision"]
