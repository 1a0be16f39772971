"""Jobs and queries over a lake folder."""
