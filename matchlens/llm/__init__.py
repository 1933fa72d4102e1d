"""Jobs that prepare text for training language models: counting, cleaning, de-duplicating, mixing and packing."""
