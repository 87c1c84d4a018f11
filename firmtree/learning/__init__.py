"""Spark ML models for the links that fixed rules and manually maintained lists cannot resolve."""
