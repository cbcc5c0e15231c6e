"""Inventory by store and product: stock policy levels, weekly roll-forward and snapshot audits."""
