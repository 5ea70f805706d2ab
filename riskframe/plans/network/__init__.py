"""Graph analysis of the links between accounts."""

from riskframe.plans.network.devices import shared_device_rings

__all__ = [
    "shared_device_rings",
]
