"""Tables, topics and message codecs."""
