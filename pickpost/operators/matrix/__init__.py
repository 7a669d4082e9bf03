"""The rating matrix and item-item matrices for a catalogue of bounded size."""
