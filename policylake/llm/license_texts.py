"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and its label. A ``verbatim`` template requires an exact phrase match."""

    label: str
    text: str
    verbatim: bool = False


PHRASES = (
    LicenseTemplate("cc-by", "cc by", verbatim=True),
    LicenseTemplate("gpl", "general public license", verbatim=True),
    LicenseTemplate("reserved", "all rights reserved", verbatim=True),
)

# Standard notices and distinctive sentences from common public licenses.
NOTICES = (
    LicenseTemplate("agpl", "under the terms of the GNU Affero General Public License"),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "licensed under a Creative Commons Attribution License"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("gpl", "licensed under the GNU GPL"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "under the terms of the GNU Lesser General Public License"),
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
