"""Order and campaign analytics for a direct-to-consumer wine shop, on Apache Spark."""

from cellarbook.session import get_session
from cellarbook.settings import Feature, Period, Promotion, Rules, SendPlan
from cellarbook.sources.shop import Shop

__all__ = ["Feature", "Period", "Promotion", "Rules", "SendPlan", "Shop", "get_session"]
