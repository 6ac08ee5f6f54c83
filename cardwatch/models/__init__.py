"""Models for payment scoring and card clustering."""
