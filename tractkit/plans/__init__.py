"""End-to-end jobs: silver themes, wide and gold layers, spatial layers, address register, profiles."""
