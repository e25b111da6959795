"""DataFrame -> DataFrame operators over rides and text; they run on batches and streams."""
