"""Forecasting and machine learning models for telemetry data."""
