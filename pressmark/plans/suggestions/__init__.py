"""Editorial suggestions from models trained on the catalogue."""
