"""Models trained on the merged listening history."""
