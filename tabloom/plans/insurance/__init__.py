"""Jobs for insurance policy and premium data."""
