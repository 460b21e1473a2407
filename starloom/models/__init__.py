"""Predictive models. Each is fitted by aggregation, in a fixed number of passes over the data."""
