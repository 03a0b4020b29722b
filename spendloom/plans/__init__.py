"""Logical plans for the warehouse model: staging, the star schema and the four standard reports."""
