"""Jobs for the used-car listings dataset."""
