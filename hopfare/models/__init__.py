"""Learned and statistical models of customer behaviour."""
