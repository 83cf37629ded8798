"""Text templates used for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A labelled license text. A document span matches if it contains at least ``min_coverage`` of the words.

    A ``min_coverage`` of 1 requires an exact, contiguous phrase match.
    """

    label: str
    text: str
    min_coverage: float = 1.0


# The three phrases counted in every report.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Common names of well-known licenses.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("bsd", "BSD license"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# The opening text of standard license notices. These are often lightly edited, so they allow fuzzy matches.
LICENSE_NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.8,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.8,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.8,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.8,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        0.8,
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file",
        0.8,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
