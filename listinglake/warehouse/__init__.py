"""Warehouse tables, write operations and reporting views."""

from listinglake.warehouse.layers import Warehouse

__all__ = ["Warehouse"]
