"""Rule-based and ML risk flagging of card payments on Spark, for batch and streaming workloads."""

from paysieve.config import RuleConfig

__all__ = ["RuleConfig"]
__version__ = "0.1.0"
