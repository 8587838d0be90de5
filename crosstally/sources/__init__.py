"""Raw inputs and outputs: declared schemas, reading, conforming and writing."""
