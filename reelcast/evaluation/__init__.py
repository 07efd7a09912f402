"""Metrics, calibration, error reports and delivery checks over saved predictions."""
