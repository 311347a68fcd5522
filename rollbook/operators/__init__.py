"""Generic ``DataFrame -> DataFrame`` transformations, independent of the school tables."""
