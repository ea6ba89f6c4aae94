"""Refresh plans, reports and the runnable jobs built on them."""
