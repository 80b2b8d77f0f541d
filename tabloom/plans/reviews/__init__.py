"""Jobs for processing film reviews."""
