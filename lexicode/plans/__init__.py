"""Jobs over a catalogue folder: single steps, domain chains and whole coding runs."""
