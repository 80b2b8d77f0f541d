"""Jobs that process well-being survey answers."""
