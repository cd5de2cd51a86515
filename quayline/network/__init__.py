"""Graph analyses of cargo routes between places and of codes that refer to the same berth."""
