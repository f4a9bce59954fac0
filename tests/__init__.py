import os

# Read when NumPy is first imported. Multithreading slows the many small matrix products in training.
os.environ.setdefault("OMP_NUM_THREADS", "1")
