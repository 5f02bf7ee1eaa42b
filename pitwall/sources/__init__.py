"""Raw inputs: dataset declarations, landing layouts and file readers."""
