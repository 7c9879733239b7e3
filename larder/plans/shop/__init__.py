"""Storefront and back-office views, computed in batch for all products, orders and visitors."""
