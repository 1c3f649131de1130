"""Dues jobs as functions over DataFrames."""
