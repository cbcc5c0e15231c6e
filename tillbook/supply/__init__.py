"""Purchasing: orders, deliveries, suppliers and replenishment planning."""
