"""Statistics on port traffic, berth utilisation and cargo."""
