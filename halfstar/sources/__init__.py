"""Reading inputs, materializing intermediate results and publishing outputs."""
