"""Generic DataFrame operators with no advertising-specific logic."""
