"""Text templates for detecting license notices."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"


class LicenseTemplate(NamedTuple):
    """A license notice or excerpt, with its SPDX identifier and usage category."""

    license: str
    terms: str
    text: str


def _gnu_templates(
    spdx_id: str, name: str, version: str, subject: str = "program"
) -> list[LicenseTemplate]:
    header = (
        f"This {subject} is free software: you can redistribute it and/or modify it under the "
        f"terms of the GNU {name} as published by the Free Software Foundation, either version "
        f"{version} of the License, or (at your option) any later version."
    )
    notices = (f"GNU {name}, version {version}", f"GNU {name} v{version}", header)
    return [LicenseTemplate(spdx_id, COPYLEFT, text) for text in notices]


def _creative_commons_templates(
    code: str, name: str, terms: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{code}-{version}", terms, text)
        for version in ("3.0", "4.0")
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ]


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

# Standard notices and opening passages of public licenses.
_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, "under the MIT License"),
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "under the Apache License 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal"),
    LicenseTemplate("MPL-2.0", COPYLEFT, "Mozilla Public License, v. 2.0"),
    LicenseTemplate("MPL-2.0", COPYLEFT, "Mozilla Public License, version 2.0"),
    *_gnu_templates("GPL-2.0", "General Public License", "2"),
    *_gnu_templates("GPL-3.0", "General Public License", "3"),
    *_gnu_templates("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
    *_gnu_templates("LGPL-3.0", "Lesser General Public License", "3", "library"),
    *_gnu_templates("AGPL-3.0", "Affero General Public License", "3"),
    *_creative_commons_templates("BY", "Attribution", PERMISSIVE),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    *_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED
    ),
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *[
        LicenseTemplate(spdx_id, terms, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, terms in dict.fromkeys(
            template[:2] for template in _TEXT_TEMPLATES
        )
    ],
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved"
    ),
)
