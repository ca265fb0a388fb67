"""Engagement, spending, card and trading analytics that go beyond the gold tables."""
