"""Jobs for loan application data."""
