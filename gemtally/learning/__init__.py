"""Models trained on player events: churn, conversion, spend, play styles and card recommendations."""
