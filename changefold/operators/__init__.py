"""DataFrame operators over keyed change logs."""
