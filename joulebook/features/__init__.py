"""Model features derived from reports and scoring requests."""
